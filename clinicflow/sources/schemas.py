"""Declared schemas of the clinic tables. Tables are always read with these schemas, never inferred.

Column names and state values stay in Portuguese, as they are the data contract of the source system.
``DEFAULTS`` lists the declared default of columns that older files may lack; any other absent column is NULL.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SALAS = """id BIGINT, nome STRING, tipo STRING, andar INT, capacidade_simultanea INT, ativo BOOLEAN,
hora_abre INT, hora_fecha INT, agendavel_por ARRAY<STRING>"""

CONVENIOS = """id BIGINT, nome STRING, tipo STRING, exige_autorizacao_exame BOOLEAN,
exige_autorizacao_cirurgia BOOLEAN, validade_requisicao_dias INT"""

MEDICOS = "id BIGINT, nome STRING, tipo STRING, especialidade STRING"

AGENDAS_LOGICAS = """id BIGINT, nome STRING, medico_id BIGINT, tipo STRING, local STRING, sala_padrao_id BIGINT,
tempo_atendimento_min INT, qtd_periodo INT, ativo BOOLEAN, atendimentos_permitidos ARRAY<STRING>,
contrato_id BIGINT, contrato_tipo_remuneracao STRING, contrato_percentual DECIMAL(5,2),
contrato_valor DECIMAL(12,2), contrato_base_calculo STRING, categoria_agenda STRING"""

RESERVAS = """id BIGINT, data DATE, hora_ini INT, hora_fim INT, medico_id BIGINT, sala_id BIGINT,
agenda_logica_id BIGINT, titulo STRING, turno STRING, recorrencia STRING, estado STRING, hora_extra BOOLEAN,
pagamento_tipo STRING, motivo_bloqueio STRING, serie_id BIGINT, liberado_em TIMESTAMP, atende_pa BOOLEAN,
padroes ARRAY<STRUCT<agenda_logica_id: BIGINT, cota: INT, ordem: INT>>"""

VAGAS_EXTRAS = """id BIGINT, reserva_id BIGINT, agenda_logica_id BIGINT, medico_id BIGINT, data DATE,
quantidade INT, max_por_horario INT, motivo STRING, autorizado_por STRING, autorizado_em TIMESTAMP,
valido_ate DATE, status STRING, usadas INT, valor_acordado DECIMAL(12,2)"""

PACIENTES = """id BIGINT, nome STRING, cpf STRING, telefone STRING, whatsapp STRING, telefone_responsavel STRING,
nome_responsavel STRING, nascimento DATE, sobe_escada BOOLEAN, status_cadastro STRING, convenio_id BIGINT,
categoria_id STRING, criado_em TIMESTAMP"""

AGENDAMENTOS = """id BIGINT, paciente_id BIGINT, agenda_logica_id BIGINT, medico_id BIGINT, sala_id BIGINT,
exame_id BIGINT, procedimento_id BIGINT, solicitacao_id BIGINT, tipo STRING, data DATE, hora INT, status STRING,
lateralidade STRING, encaixe BOOLEAN, reagendamento_de BIGINT, motivo_reagendamento STRING, observacao STRING,
criado_por STRING, criado_em TIMESTAMP, cancelado_em TIMESTAMP, motivo_cancelamento STRING,
cancelado_com_antecedencia_h INT, chegada_em TIMESTAMP, origem_incerta BOOLEAN, categoria_id STRING,
visita_registrada BOOLEAN, visita_em TIMESTAMP, contrato_id BIGINT, repasse_tipo STRING,
repasse_percentual DECIMAL(5,2), repasse_valor DECIMAL(12,2), repasse_base STRING, repasse_congelado_em TIMESTAMP,
vaga_extra_id BIGINT, autorizacao_item_id BIGINT"""

SOLICITACOES = """id BIGINT, paciente_id BIGINT, convenio_id BIGINT, medico_solicitante_id BIGINT, exame_id BIGINT,
procedimento_id BIGINT, nome_item STRING, codigo_tuss STRING, lateralidade STRING, status STRING,
retorno_data DATE, criado_em TIMESTAMP, entregue_em TIMESTAMP, numero_requisicao STRING,
requisicao_emitida DATE, requisicao_validade DATE, exige_autorizacao BOOLEAN, autorizacao_status STRING,
autorizacao_validade DATE, quantidade_solicitada INT, quantidade_autorizada INT, autorizacao_item_id BIGINT,
olhos_pendentes STRING"""

AUTORIZACAO_ITEM = """STRUCT<id: BIGINT, exame_id: BIGINT, procedimento_id: BIGINT, descricao: STRING,
codigo_tuss: STRING, lateralidade: STRING, quantidade_autorizada: INT, quantidade_utilizada: INT,
valor_autorizado: DECIMAL(12,2)>"""

AUTORIZACOES = f"""id BIGINT, paciente_id BIGINT, convenio_id BIGINT, numero_requisicao STRING,
senha_autorizacao STRING, emitida_em DATE, validade DATE, status STRING, origem STRING, recebida_em TIMESTAMP,
itens ARRAY<{AUTORIZACAO_ITEM}>"""

WEBHOOK_MENSAGENS = """event STRING, ticket_id STRING, contact STRUCT<id: STRING, number: STRING, name: STRING>,
message STRUCT<id: STRING, type: STRING, text: STRING, file_url: STRING, timestamp: TIMESTAMP>,
recebido_em TIMESTAMP"""

AGENDA_LEGADO = """id BIGINT, nome STRING, id_medico BIGINT, id_paciente BIGINT, id_convenio BIGINT,
dt_agenda TIMESTAMP_NTZ, dt_cadastro TIMESTAMP_NTZ, dt_entrada TIMESTAMP_NTZ, dt_liberacao TIMESTAMP_NTZ,
atendimentos_permitidos INT, atendimento STRING, escada STRING, id_user_adicionado INT, status INT, tipo INT"""

LISTA_ESPERA = """id BIGINT, paciente_id BIGINT, agenda_logica_id BIGINT, medico_id BIGINT, tipo STRING,
prioridade STRING, entrou_em DATE, status STRING, avisado_em TIMESTAMP, observacao STRING"""

CONTATOS = """id BIGINT, contato_externo_id STRING, telefone STRING, nome STRING, criado_em TIMESTAMP,
vinculos ARRAY<STRUCT<id: BIGINT, paciente_id: BIGINT, relacao: STRING, autorizado_a_agendar: BOOLEAN,
confirmado_em: TIMESTAMP>>"""

EXAMES = """id BIGINT, sigla STRING, nome STRING, preparo STRING, dilata BOOLEAN, ordem INT, duracao_min INT,
sala_id BIGINT, equipamento STRING, sala_alternativa_id BIGINT, equipamento_alternativo STRING"""

EXAME_AGENDAMENTOS = """id BIGINT, paciente_id BIGINT, data DATE, exames ARRAY<BIGINT>, ini INT, fim INT,
sala_id BIGINT, numero_requisicao STRING, criado_em TIMESTAMP,
eventos ARRAY<STRUCT<id: BIGINT, status: STRING, em: TIMESTAMP, sala_id: BIGINT, tecnico_id: BIGINT>>"""

SCHEMAS: dict[str, str] = {
    "salas": SALAS,
    "convenios": CONVENIOS,
    "medicos": MEDICOS,
    "agendas_logicas": AGENDAS_LOGICAS,
    "reservas": RESERVAS,
    "vagas_extras": VAGAS_EXTRAS,
    "pacientes": PACIENTES,
    "agendamentos": AGENDAMENTOS,
    "solicitacoes": SOLICITACOES,
    "autorizacoes": AUTORIZACOES,
    "webhook_mensagens": WEBHOOK_MENSAGENS,
    "agenda_legado": AGENDA_LEGADO,
    "lista_espera": LISTA_ESPERA,
    "contatos": CONTATOS,
    "exames": EXAMES,
    "exame_agendamentos": EXAME_AGENDAMENTOS,
}

# Declared defaults of columns added to the source tables over time; rows of older files take these.
DEFAULTS: dict[str, dict[str, object]] = {
    "reservas": {"atende_pa": False, "hora_extra": False},
    "vagas_extras": {"max_por_horario": 1, "status": "ativa", "usadas": 0},
    "agendamentos": {"origem_incerta": False, "visita_registrada": False, "encaixe": False},
    "agendas_logicas": {"categoria_agenda": "medica"},
    "autorizacoes": {"status": "ativa"},
}

# Tables whose exact copies share the id; other tables promise unique ids.
COPIED_BY_ID = ("agendamentos", "agenda_legado")


def struct_type(name: str) -> StructType:
    return StructType.fromDDL(" ".join(SCHEMAS[name].split()))
