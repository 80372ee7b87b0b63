"""Reconcile transactions against fee records and related transactions."""
