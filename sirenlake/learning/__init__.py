"""Models trained on historical incidents: call classification, response time and hourly demand."""
