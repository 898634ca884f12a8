"""DataFrame-to-DataFrame operators for the silver, gold and report layers."""
