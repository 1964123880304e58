"""Reading landed inputs and shop extracts; writing warehouse tables and exports."""
