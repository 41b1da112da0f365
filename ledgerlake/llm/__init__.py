"""Preparation of training text: counting, fingerprints, licences, personal data, filters, mixing and token files."""
