"""DataFrame -> DataFrame steps of the expense flow, its reports and audits."""
