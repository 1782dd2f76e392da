"""Job plans: how the operators are wired into runs over a folder of tables."""
