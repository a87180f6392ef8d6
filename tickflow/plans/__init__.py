"""Query plans: enrichment, dashboard panels, bucket queries and audits."""
