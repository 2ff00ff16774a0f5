"""Tests for proofbox."""
