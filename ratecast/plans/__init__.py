"""Jobs that compose ratecast operators into silver tables, marts and reports."""
