"""Small building blocks: column expressions for the JVM, and Arrow conversions for tasks that use NumPy."""
