"""Models trained on payments: amount outlier limits, customer segments and failure risk."""
