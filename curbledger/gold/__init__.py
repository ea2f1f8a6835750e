"""Gold layer: blocked segments, compensation, the two payout models and their audits."""
