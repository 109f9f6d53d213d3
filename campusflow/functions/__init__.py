"""Column expressions shared by the jobs. Every helper returns a Spark ``Column`` built from
built-in functions, so it stays inside whole-stage code generation."""
