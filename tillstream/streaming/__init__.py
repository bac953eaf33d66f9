"""Write Structured Streaming output to tables that support concurrent SQL reads."""
