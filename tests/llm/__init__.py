"""Tests for the corpus operators. All texts, addresses, chats and credentials are synthetic."""
