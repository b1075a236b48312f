"""Column-level functions: ``Column -> Column`` expressions that stay in the JVM."""
