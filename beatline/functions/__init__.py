"""Column functions: every cleaning and coding rule as a JVM-side expression."""
