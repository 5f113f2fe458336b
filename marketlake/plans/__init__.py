"""The warehouse's models, reports and analytics, composed from the operators."""
