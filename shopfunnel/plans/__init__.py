"""Report plans: dashboard reports, period comparisons, audits, refreshes."""
