"""Rule-based detectors for the five fraud patterns. None of them uses fraud labels."""
