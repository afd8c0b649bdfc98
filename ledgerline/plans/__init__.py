"""The jobs: dashboard KPIs, sales analytics, account roll-ups, intake triage and model-reply checks."""
