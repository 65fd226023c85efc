"""Column expressions that tolerate dirty data without raising errors."""
