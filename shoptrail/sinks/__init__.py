"""Writers for tables and for the text formats that ``shoptrail.sources`` reads."""
