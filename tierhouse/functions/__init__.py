"""Column expressions for money, text, JSON and load scripts, plus vector kernels that run on executors."""
