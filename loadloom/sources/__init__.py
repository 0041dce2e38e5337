"""Reading raw inputs, and storing tables and reports."""
