"""The credit-default and value-prediction workloads, assembled from the operators."""
