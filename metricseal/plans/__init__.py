"""End-to-end jobs composed from the operators: build, certify, prove, schedule."""
