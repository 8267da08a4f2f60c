"""Inputs: Kafka records, archived log files, the IP range file and offset observations."""
