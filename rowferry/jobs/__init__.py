"""Write jobs for any source and target. Each validates, quarantines invalid rows, publishes and reports."""
