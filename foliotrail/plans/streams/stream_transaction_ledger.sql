SELECT * FROM {transaction_ledger}
