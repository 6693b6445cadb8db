"""Column expressions. All use Spark built-in functions, so they run entirely in the JVM."""
