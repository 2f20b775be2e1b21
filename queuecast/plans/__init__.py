"""Planning tools for publish jobs: dry runs, data profiles and a latency model. None of them send messages."""
