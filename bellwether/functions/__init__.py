"""Row-level expressions: raw text parsing, landing keys, calendar arithmetic and indicator formulas."""
