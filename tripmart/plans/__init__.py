"""Layer refresh plans (bronze, silver, gold), the versioned table store and the audit trail."""
