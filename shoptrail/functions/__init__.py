"""Column expressions shared by the jobs. They use only built-in functions and run in the JVM."""
