"""Platform monitoring: throughput, latency, consumer lag and skew."""
