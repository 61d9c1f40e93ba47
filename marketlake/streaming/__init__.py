"""Structured Streaming jobs: landing new files and keeping id-rule reports current."""
