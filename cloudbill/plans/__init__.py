"""Multi-step billing plans: bill documents, statements and the month close."""
