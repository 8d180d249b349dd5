"""Column expressions shared by the reports. They use only Spark built-in functions, with no UDFs."""
