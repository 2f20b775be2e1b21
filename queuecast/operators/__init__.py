"""DataFrame operators for publishing messages, and their shared skew-resistant helpers."""
