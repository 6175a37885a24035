"""Models trained on the listings using Spark ML or plain aggregations."""
