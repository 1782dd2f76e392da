"""Column expressions shared by the operators (no UDFs: all JVM-side)."""
