"""The daily KPI view: measures from five fact tables, joined with weekly ranks."""
