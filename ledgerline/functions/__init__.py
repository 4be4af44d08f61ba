"""Column-expression helpers: every function returns a JVM-side ``Column``."""
