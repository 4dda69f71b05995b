"""DataFrame -> DataFrame operators.  They do no I/O and read no clock."""
