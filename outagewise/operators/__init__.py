"""DataFrame-to-DataFrame operators of the outage ageing reports."""
