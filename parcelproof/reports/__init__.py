"""Reports on audit coverage gaps, root causes of billing errors and corrective actions."""
