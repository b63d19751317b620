"""Jobs that write data: loading, building, merging and exporting."""
