"""Spark pipelines that turn landed web pages of company earnings estimates into history, audits and models."""
