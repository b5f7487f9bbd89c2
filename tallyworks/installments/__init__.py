"""Phone installment contract analytics: balances, payment history and repayment forecasts."""
