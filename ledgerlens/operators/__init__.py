"""``DataFrame -> DataFrame`` operators for transaction-risk analytics."""
