"""Generic DataFrame operators that Spark does not provide, independent of the rewards domain."""
