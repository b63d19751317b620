"""Core audit logic: turns raw scans, invoices and fees into per-parcel audit results and claims."""
