"""Run any publish job against a simulated queue and inspect the requests it would have sent."""
