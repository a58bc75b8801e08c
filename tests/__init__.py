"""Tests for the echoland library."""
