"""Column expressions for IP addresses, timestamps and JSON records. All of them run inside the JVM."""
