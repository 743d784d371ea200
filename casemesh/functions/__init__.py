"""Column expressions: built-in Spark functions only, so every rule stays
inside whole-stage code generation and runs on the executors."""
