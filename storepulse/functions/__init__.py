"""Column-expression building blocks (money, time, rule labels)."""
