"""Jobs composed from the operators: refresh runs and one runnable per report."""
