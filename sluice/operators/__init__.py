"""Generic DataFrame operators; none of them knows banking column names."""
