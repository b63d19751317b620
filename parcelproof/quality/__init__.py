"""Data quality and accounting checks for the inputs, derived relations and results."""
