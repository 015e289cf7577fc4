"""Dashboard reports computed from the KPI view or a KPI export."""
