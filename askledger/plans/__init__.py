"""Batch jobs that combine sources and operators: archiving, labelling, publishing, export."""
