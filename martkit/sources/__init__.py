"""Where data comes from and goes to: raw extracts, CSV exports and the table store."""
