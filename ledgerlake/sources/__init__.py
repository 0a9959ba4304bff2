"""Readers for the stored tables, landed ERP documents and uploads, and writers for exports."""
