"""DataFrame -> DataFrame operators of the ledger, the views and the reports."""
