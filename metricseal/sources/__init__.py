"""Reading raw inputs and the governance tables; writing and reading results."""
